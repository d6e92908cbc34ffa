SELECT * FROM @best_provider UNION ALL SELECT * FROM @worst_provider
