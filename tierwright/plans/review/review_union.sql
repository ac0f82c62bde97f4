SELECT *, 'close' AS review_kind FROM {{campaign_review}}
UNION ALL SELECT *, 'reset' FROM {{reappointment_review}}
