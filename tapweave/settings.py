"""Configuration options shared by all jobs, and their defaults."""

from __future__ import annotations

from dataclasses import dataclass, field

# Extensions of metadata and export files stored alongside captures. All other files are treated as captures.
SKIPPED_EXTENSIONS = ("json", "csv", "txt", "data")

# The default traffic classes. A class's label is its index in this list.
DEFAULT_CLASSES = (
    "AIMchat",
    "aim_chat",
    "email",
    "facebook_audio",
    "facebookchat",
    "facebook_chat",
    "facebook_video",
    "ftps_down",
    "ftps_up",
    "gmailchat",
    "hangout_chat",
    "hangouts_audio",
    "hangouts_chat",
    "hangouts_video",
    "ICQchat",
    "icq_chat",
    "netflix",
    "scp",
    "scpDown",
    "scpUp",
    "sftp",
    "sftpDown",
    "sftp_down",
    "sftpUp",
    "sftp_up",
    "skype_audio",
    "skype_chat",
    "skype_file",
    "skype_video",
    "spotify",
    "torFacebook",
    "torGoogle",
    "Torrent",
    "torTwitter",
    "torVimeo",
    "torYoutube",
    "vimeo",
    "voipbuster",
    "vpn_aim_chat",
    "vpn_bittorrent",
    "vpn_email",
    "vpn_facebook_audio",
    "vpn_facebook_chat",
    "vpn_ftps",
    "vpn_hangouts_audio",
    "vpn_hangouts_chat",
    "vpn_icq_chat",
    "vpn_netflix",
    "vpn_sftp",
    "vpn_skype_audio",
    "vpn_skype_chat",
    "vpn_skype_files",
    "vpn_spotify",
    "vpn_vimeo",
    "vpn_voipbuster",
    "vpn_youtube",
    "youtube",
    "youtubeHTML",
)

CHOICES = {
    "formats": ("pcap", "pcapng", "gzip"),
    "label_match": ("last", "longest"),
    "label_from": ("path", "name", "full"),
    "direction_by": ("outer", "ip"),
}


def _option(default, help_text: str):
    return field(default=default, metadata={"help": help_text})


@dataclass(frozen=True)
class Settings:
    """Options for reading captures, labelling them and extracting features."""

    formats: tuple[str, ...] = _option(
        ("pcap",), "file formats to accept; files in any other are rejected"
    )
    strict: bool = _option(
        False, "fail on the first bad file or line instead of listing it and going on"
    )
    retry_rejected: bool = _option(
        False, "when adding to a table, read the files that it has rejected again"
    )
    single_file: bool = _option(
        True, "write a CSV data set as one file rather than as a folder of parts"
    )
    partitions: int | None = _option(
        None, "shuffle the packets of a folder into this many tasks after reading"
    )
    split_bytes: int = _option(
        128 << 20, "a larger pcap file is read by several tasks, one byte range each"
    )
    label_match: str = _option(
        "last",
        "which of several class names in a path wins: the last listed or the longest",
    )
    label_from: str = _option(
        "path",
        "look for class names in the relative path, the file name, or the full path",
    )
    all_link_types: bool = _option(
        False, "also read Linux cooked, loopback and single-version raw IP frames"
    )
    dns_ports: tuple[int, ...] = _option(
        (53,), "a TCP or UDP packet is DNS if either of its ports is one of these"
    )
    tls_ports: tuple[int, ...] = _option(
        (), "recognise TLS on these ports only; none means on any port"
    )
    count_padding: bool = _option(
        False, "let trailer padding count as payload when empty TCP packets are dropped"
    )
    sequence_length: int = _option(
        30, "number of leading packets whose size, direction and gap describe a flow"
    )
    min_packets: int = _option(
        10, "flows with fewer packets are left out of the flow table"
    )
    direction_by: str = _option(
        "outer",
        "tell directions apart by the outermost (on Ethernet, MAC) or IP addresses",
    )
    vector_width: int = _option(
        1500, "number of bytes to which a packet sample is cut or padded"
    )
    payload_width: int = _option(
        784, "number of bytes to which the payload sample of a flow is cut or padded"
    )
    mask_ip: bool = _option(True, "blank the IP addresses in samples and copies")
    mask_port: bool = _option(True, "blank the TCP and UDP ports in samples and copies")
    num_shards: int = _option(
        16384, "number of shards over which packet samples are shuffled"
    )
    seed: int = _option(0, "seed of that shuffle and of the models")
    window_seconds: int = _option(
        300, "length of the windows in which live traffic is reported"
    )
    idle_seconds: int = _option(60, "a longer pause in a connection ends its session")

    def __post_init__(self) -> None:
        for name, allowed in CHOICES.items():
            value = getattr(self, name)
            if not set([value] if isinstance(value, str) else value) <= set(allowed):
                raise ValueError(f"{name} must be among {allowed}, not {value!r}")
        size_fields = (
            "split_bytes",
            "sequence_length",
            "vector_width",
            "payload_width",
            "num_shards",
        )
        for name in (*size_fields, "window_seconds", "idle_seconds"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")


DEFAULTS = Settings()
