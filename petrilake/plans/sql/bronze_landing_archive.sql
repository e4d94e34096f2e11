SELECT drop_id, file_path, strlen(file_text) AS size_bytes, sha256(file_text) AS checksum
FROM export_drops
