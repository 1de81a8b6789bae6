"""Jobs that prepare web-scale text for language-model training: scoring,
de-duplication, decontamination, archives, token counts and packing."""
