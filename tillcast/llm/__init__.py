"""Prepare text corpora for language-model training: extract, archive, score, deduplicate, decontaminate and mix.

Nothing else in the library imports this subpackage. Its operators handle edge cases consistently:

* Null text is treated as empty, texts are never truncated, and empty input produces an empty result.
* Operators read only the columns they reference, so additional columns may have any name.
* Row-wise operators (PII, HTML, quality, toxicity) return a result for every row, regardless of its id.
* Operators that compare rows need a unique key, so they pass their input through
  :func:`tillcast.llm.corpus.deduplicate_by_id`, which keeps one row per id and drops rows with a null id.
"""
