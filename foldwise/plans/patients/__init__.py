"""Jobs that derive patient-level features and diagnoses from stacks of nodule likelihoods."""
