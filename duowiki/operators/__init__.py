"""The jobs of the bilingual wiki, one module per subject."""
