"""Running indicators over fact tables that arrive as a stream of files."""
