"""Operators that turn crawled text into training data for language models.

They read ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``pages`` (``page_id``,
``url``, ``html``) or ``embeddings`` (``vec_id``, ``embedding``). All operators follow these rules:

- Empty input produces an empty result with the same output schema.
- Texts are never truncated, regardless of length.
- Extra columns never affect an operator, regardless of their names. When input columns are passed
  through, an output column replaces any input column with the same name.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only requires
  rerunning its own tasks.
"""
