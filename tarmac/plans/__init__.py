"""Plans: named jobs over a data folder, and the one-pass dashboard render."""
