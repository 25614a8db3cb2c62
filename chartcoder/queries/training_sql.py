"""DuckDB reference SQL for the result of saving and restoring the models."""

SAVED_MODELS = """
SELECT model, tensor, shape, weights,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM batch_log) l WHERE l.model = w.model) AS n_log_lines,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM saved_predictions) p WHERE p.model = w.model) AS n_predictions
FROM saved_weights w"""
