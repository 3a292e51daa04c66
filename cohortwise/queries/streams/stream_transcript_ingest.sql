SELECT source_id, response_id, outcome, record_count, program, gpa, fetches, failures FROM chosen_responses
