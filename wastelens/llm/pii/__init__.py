"""PII detection and redaction using candidate generation and gradient boosting.

High-recall regexes generate overlapping candidate spans (``candidates``), boosted trees score each on its format and
context (``features``, ``boosting``), and a calibrated threshold per PII type selects the spans to redact
(``detection``). The whole pipeline is one SQL expression on the text, so it needs no shuffle or Python worker.
"""
