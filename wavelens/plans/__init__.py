"""Table builds and analyses: each is a DataFrame plan over the stored or raw tables."""
