"""Reusable DataFrame operators: top-k, next row in session, share remarks, distinct counts, bans."""
