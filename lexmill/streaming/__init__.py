"""Tables updated incrementally with each load, without reprocessing earlier text."""
