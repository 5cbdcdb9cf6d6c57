"""Models fitted to patient data. Most trigger Spark jobs when called; all are deterministic."""
