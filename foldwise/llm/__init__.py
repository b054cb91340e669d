"""Operations for preparing language-model training text at scale."""
