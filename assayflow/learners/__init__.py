"""Learning algorithms. Each fits many trials at once so that a hyperparameter search can share data scans."""
