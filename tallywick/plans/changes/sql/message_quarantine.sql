-- uses: judged_messages
SELECT input_table, message_id, status FROM judged_messages
