"""Jobs of the star: silver, dimensions, facts, loads, reports and checks."""
