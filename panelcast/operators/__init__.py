"""DataFrame-to-DataFrame operators over monthly panels."""
