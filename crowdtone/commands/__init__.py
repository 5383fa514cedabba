"""CLI subcommands and their options."""
