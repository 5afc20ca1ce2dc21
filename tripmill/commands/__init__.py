"""CLI subcommands. Each one maps its options to a single library call."""
