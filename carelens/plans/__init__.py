"""Report plans built from the operators, with reference SQL for each."""
