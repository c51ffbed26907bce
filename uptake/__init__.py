"""uptake: Spark-native analytics for forecasting rare adoption outcomes over several horizons.

The package turns session tables (a farmer attending a training event, with 0/1 adoption labels
at 7, 90 and 120 days) into history features, text features, cross-validation folds, calibrated
and blended model scores, exact rare-event metrics and dataset diagnostics. Everything is
expressed with the DataFrame API so Catalyst plans it and the work scales with the cluster.

Layout:

* ``sources``   -- table readers, declared schemas, CSV export/import, validation and quarantine
* ``functions`` -- Column helpers: date parsing, topic text, tokens, probability arithmetic
* ``operators`` -- DataFrame -> DataFrame building blocks (history, metrics, encoders, ...)
* ``plans``     -- end-to-end jobs that read a folder of tables and return a result DataFrame
* ``streaming`` -- Structured Streaming maintenance of the entity history
"""

from uptake.schema import ENTITIES, HORIZONS, LABELS, TAGS

__all__ = ["ENTITIES", "HORIZONS", "LABELS", "TAGS"]
