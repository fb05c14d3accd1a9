"""Names and layouts of the metadata and audio descriptor vectors."""

# The eight metadata columns of a catalog row, in vector order (tempo is divided by 200).
METADATA_COLUMNS = [
    "danceability", "energy", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo",
]

# The seven unit-range metadata columns shown in a track profile (tempo excluded).
PROFILE_COLUMNS = METADATA_COLUMNS[:7]

TEMPO_DIVISOR = 200.0

# Chroma pitch classes, C to B.
PITCH_CLASSES = ["C", "C#", "D", "D#", "E", "F", "F#", "G", "G#", "A", "A#", "B"]

# The 56 audio descriptors in stored order: MFCC means, MFCC stds, chroma means,
# spectral centroid/bandwidth/rolloff and zcr/rms (mean then std), tempo, contrast bands.
AUDIO_FEATURE_NAMES = (
    [f"mfcc{i}_mean" for i in range(1, 14)]
    + [f"mfcc{i}_std" for i in range(1, 14)]
    + [f"chroma_{p}" for p in PITCH_CLASSES]
    + ["centroid_mean", "centroid_std", "bandwidth_mean", "bandwidth_std",
       "rolloff_mean", "rolloff_std", "zcr_mean", "zcr_std", "rms_mean", "rms_std"]
    + ["audio_tempo"]
    + [f"spec_contrast_{i}" for i in range(1, 8)]
)

AUDIO_WIDTH = len(AUDIO_FEATURE_NAMES)  # 56
META_WIDTH = len(METADATA_COLUMNS)  # 8

# Names of the 64 positions of the fused (metadata + audio) vector.
FUSED_FEATURE_NAMES = METADATA_COLUMNS + AUDIO_FEATURE_NAMES

# Scoring modes of the hybrid distance.
MODES = ("hybrid", "mse_only", "cos_only")

# Column set of a catalog line that the master table keeps.
CATALOG_COLUMNS = ["track_id", "track_name", "track_artist", "playlist_genre"] + METADATA_COLUMNS
