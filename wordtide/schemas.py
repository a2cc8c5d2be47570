"""Explicit input schemas. Schema inference is never used."""

# A message as published to a topic.
MESSAGE = "value string, publish_time timestamp, attributes map<string,string>"

# A message as delivered by the broker; a redelivery duplicates the row, including message_id.
BROKER_MESSAGE = "message_id bigint, publish_time timestamp, attributes map<string,string>, value string"

# A subscriber log record; delivery_id is unique, even across redeliveries.
DELIVERY = (
    "delivery_id bigint, message_id bigint, account_id bigint, publish_time timestamp, "
    "receive_time timestamp, attributes map<string,string>, value string"
)

TEXT_LINE = "line_id bigint, file_path string, line_no bigint, written_at timestamp, value string"
DOCUMENT = "doc_id bigint, text string"
TAG_LEXICON = "term string, tag string"
SENTIMENT_LEXICON = "term string, weight int"
GAZETTEER = "phrase string, name string, type string"
LEXICON_EDIT = "edit_id bigint, edited_at timestamp, term string, tag string"
FILTER_PATTERN = "pattern_id bigint, pattern string"
TAGGED_SENTENCE = "sentence_id bigint, lang string, tokens array<struct<token:string,tag:string,entity:string>>"
RATED_TEXT = "text_id bigint, lang string, text string, rating int"
