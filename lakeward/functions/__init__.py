"""Column expressions: hashing, masking, encryption, signing, cleaning and parsing."""
