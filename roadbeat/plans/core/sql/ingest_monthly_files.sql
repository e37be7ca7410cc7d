SELECT * EXCLUDE (source_file) FROM {{stream_ingest_files}}
