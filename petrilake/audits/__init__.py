"""Data quality audits that detect data a load would drop, misalign or double-count."""
