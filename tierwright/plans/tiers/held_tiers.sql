SELECT * FROM {{recorded_tiers}} JOIN {{valid_campaigns}} USING (campaign) WHERE tier IS NOT NULL
