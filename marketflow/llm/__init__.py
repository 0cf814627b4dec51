"""Text preparation for language-model training: archiving, scoring, filtering, deduplication and mixing.

Operators take documents with the columns `doc_id` and `text`, or pages with `page_id`, `url` and `html`. Columns
added by an operator overwrite input columns of the same name; all other columns pass through unchanged.
"""
