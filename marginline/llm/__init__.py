"""Operations for preparing language-model training text: duplicate removal, language and quality
models, benchmark decontamination, source mixing, token counting, web archives and vector search."""
