SELECT log_id, line, line <> plain AS changed FROM logs
