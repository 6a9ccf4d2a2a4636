"""Writers: measurement tables, quarantine tables, text logs and bus messages."""
