SELECT DISTINCT photo_id, user_nsid, user_nickname, date_taken, date_uploaded, capture_device, title, description, user_tags, machine_tags, longitude, latitude, accuracy, page_url, download_url, license_name, license_url, server_id, farm_id, secret, secret_original, extension_original, media_marker, fetched_at FROM photos
