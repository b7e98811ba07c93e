"""Sources and sinks: raw text files, tables by suffix, folders of per-series files."""
