"""DataFrame operators over many series; series key columns are always parameters."""
