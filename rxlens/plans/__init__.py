"""The analyses, quality and integrity checks, profiles, summaries, refresh and publishing."""
