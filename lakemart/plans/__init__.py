"""The film lake's jobs and reports, built from the operators."""
