"""Jobs that build features from a mixed-type demand log and predict demand."""
