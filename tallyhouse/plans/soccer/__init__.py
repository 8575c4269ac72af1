"""Soccer: league tables from match results, trends over seasons, and match prediction."""
