"""Extract the order database to bronze and audit for data that the extract missed."""
