"""Order pipelines: edits, change data capture (CDC), history, audits and reports."""
