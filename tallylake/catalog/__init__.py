"""The data dictionary: comments and governance tags, their coverage, and Markdown exports."""
