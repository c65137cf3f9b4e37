"""Gold layer: a star schema of three fact tables and seven conformed dimensions."""
