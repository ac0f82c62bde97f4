SELECT * EXCLUDE (edit_id, edited_at) FROM {{kpi_edit_stream}}
