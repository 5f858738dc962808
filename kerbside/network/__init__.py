"""Graph analytics jobs for accounts and locations."""
