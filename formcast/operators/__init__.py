"""DataFrame-to-DataFrame operators over the match log and its derivations."""
