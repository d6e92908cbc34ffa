SELECT region, count(city_id) AS cities_in_region FROM dim_cities GROUP BY ALL
