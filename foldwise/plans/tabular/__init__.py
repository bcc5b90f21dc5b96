"""Jobs for tabular numeric features, with a labelled training table and an unlabelled scoring table."""
