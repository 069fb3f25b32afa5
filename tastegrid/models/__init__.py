"""Rating models: training, scoring, evaluation, updates and persistence."""
