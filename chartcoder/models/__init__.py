"""Word vectors and classifiers, trained and applied as data-parallel Spark jobs."""
