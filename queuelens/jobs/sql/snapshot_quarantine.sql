SELECT file_path, reason, modified_at, content FROM $judged_files WHERE reason IS NOT NULL
