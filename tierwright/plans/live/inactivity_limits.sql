SELECT dataset, pint AS days, (DATE '2023-01-15' - pint) + INTERVAL 1 SECOND AS cutoff
FROM market_params WHERE parmcode = 'REPMR0030'
