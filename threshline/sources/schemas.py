"""Explicit schemas, so readers can skip the extra pass for schema inference."""

DOWNLOADED = (
    "id string, text string, source string, created date, "
    "metadata struct<site: string, url: string, tags: array<string>>"
)
UPSTREAM = f"seq bigint, {DOWNLOADED}"
ARRIVING = (
    "record_no bigint, arrived_at timestamp, id string, text string, created date"
)
RAW = "id string, text string, created string"
RAW_LINES = "line_no bigint, file_name string, line string"
EXAMPLE = "id string, text string, formatted_text string, total_tokens int"
STORED_EXAMPLES = "id string, text string, folder string, file_name string"
DOCUMENTS = "doc_id bigint, text string, lang string, source string"
QUESTIONS = "question_id bigint, text string"
MODEL_OUTPUTS = (
    "output_id bigint, question_id bigint, model_name string, prompt string, response string, "
    "generated_at timestamp"
)
VOCABULARY = "token_id bigint, token string"
MERGES = "merge_rank bigint, left_token string, right_token string"
