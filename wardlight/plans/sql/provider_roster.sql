SELECT * EXCLUDE (image_url) FROM dim_providers
