"""Models trained on the link graph. State that grows with the graph stays in tables, not memory."""
