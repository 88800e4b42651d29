SELECT unnest(['HC', 'FR', 'BW', 'PC']) AS bu, * FROM programme_months
