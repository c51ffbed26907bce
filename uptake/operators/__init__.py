"""DataFrame -> DataFrame operators: history, metrics, encoders, text, folds, calibration, blending."""
