"""End-to-end plans: the move report profiles and the jobs over a data folder."""
