"""Text corpus preparation for language-model training: filtering, deduplication, scoring, mixing and tokenization.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column; some also read `lang` or `source`.
Unless an operator documents otherwise:

* words are delimited by ASCII whitespace (space and the control characters from tab to carriage return);
* null text is treated as an empty string, and a null `doc_id` sorts last;
* empty input produces an empty result with the usual schema;
* other columns are never read, regardless of their names.
"""
