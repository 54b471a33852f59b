"""Flow and packet models. Executors aggregate the training data into fixed-size statistics and run inference."""
