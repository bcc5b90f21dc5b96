"""Jobs that evaluate, calibrate and ensemble the scores of externally trained models."""
