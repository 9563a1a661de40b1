"""Main text extraction for web pages, using gradient-boosted trees to classify DOM nodes."""

from tableferry.llm.html.extraction import Extractor, fit_extractor

__all__ = ["Extractor", "fit_extractor"]
