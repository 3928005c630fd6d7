"""Statistical models of votes, turnout and unemployment."""
