SELECT DISTINCT * FROM providers QUALIFY load_date = max(load_date) OVER (PARTITION BY datasource)
