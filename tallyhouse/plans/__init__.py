"""Jobs that load source files through the bronze and silver layers into the gold star schema."""
