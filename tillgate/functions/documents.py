"""Render quality reports as PDFs and attach them to emails. Both are built per report on the executors."""

import base64
import re
import textwrap
from collections.abc import Sequence
from email.policy import SMTPUTF8
from email.utils import encode_rfc2231

# Merchants identify the report email by this subject and body.
MAIL_SUBJECT = "Data Submission Report"
MAIL_TEXT = "Please find the attached report."

# This MIME boundary cannot occur in the email body or in base64 data.
_BOUNDARY = "=_report_="
# Matches a name or address that needs no escaping and fits on one header line.
_PLAIN_TEXT = re.compile(r"[\w.+/@-]{1,60}", re.ASCII)

# Layout limits for an A4 page in 10-point Courier.
_MAX_LINE_WIDTH = 80
_LINES_PER_PAGE = 52
_PAGE_TEMPLATE = b"<< /Type /Page /Parent 2 0 R /MediaBox [0 0 595 842] /Resources << /Font << /F1 3 0 R >> >> /Contents %d 0 R >>"


def render_text_pdf(lines: Sequence[str]) -> bytes:
    """Render plain text as a paginated PDF, wrapping long lines and escaping characters outside cp1252."""
    escaped = [
        line.encode("cp1252", "backslashreplace").decode("cp1252") for line in lines
    ]
    wrapped = [
        part
        for line in escaped
        for part in textwrap.wrap(line, _MAX_LINE_WIDTH) or [""]
    ]
    pages = [
        wrapped[start : start + _LINES_PER_PAGE]
        for start in range(0, len(wrapped), _LINES_PER_PAGE)
    ]
    page_refs = b" ".join(b"%d 0 R" % (4 + 2 * index) for index in range(len(pages)))
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Kids [%s] /Count %d >>" % (page_refs, len(pages)),
        b"<< /Type /Font /Subtype /Type1 /BaseFont /Courier /Encoding /WinAnsiEncoding >>",
    ]
    for page in pages:
        content = b"BT /F1 10 Tf 14 TL 56 800 Td\n%s\nET" % b"\n".join(
            b"(%s) '" % _encode_pdf_literal(line) for line in page
        )
        objects += [
            _PAGE_TEMPLATE % (len(objects) + 2),
            b"<< /Length %d >>\nstream\n%s\nendstream" % (len(content), content),
        ]
    return _assemble_pdf(objects)


def _encode_pdf_literal(line: str) -> bytes:
    return (
        line.replace("\\", r"\\")
        .replace("(", r"\(")
        .replace(")", r"\)")
        .encode("cp1252")
    )


def _assemble_pdf(objects: Sequence[bytes]) -> bytes:
    body = b"%PDF-1.4\n"
    xref_table = b"xref\n0 %d\n0000000000 65535 f \n" % (len(objects) + 1)
    for object_number, content in enumerate(objects, start=1):
        xref_table += b"%010d 00000 n \n" % len(body)
        body += b"%d 0 obj\n%s\nendobj\n" % (object_number, content)
    trailer = b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % (
        len(objects) + 1,
        len(body),
    )
    return body + xref_table + trailer


def build_report_email(
    sender: str, recipient: str, report_name: str, pdf_bytes: bytes
) -> bytes:
    """Build a MIME message with the report attached, ready to send to a mail relay.

    All emails share one template. Using ``EmailMessage`` would re-parse the same headers for every report.
    """
    lines = [
        (
            f"From: {sender}"
            if _PLAIN_TEXT.fullmatch(sender)
            else _format_header("From", sender)
        ),
        f"Subject: {MAIL_SUBJECT}",
        # Leave validation of merchant addresses to the relay, but remove line breaks to prevent header injection.
        f"To: {' '.join(recipient.splitlines())}",
        "MIME-Version: 1.0",
        f'Content-Type: multipart/mixed; boundary="{_BOUNDARY}"',
        "",
        f"--{_BOUNDARY}",
        'Content-Type: text/plain; charset="utf-8"',
        "Content-Transfer-Encoding: 7bit",
        "",
        MAIL_TEXT,
        "",
        f"--{_BOUNDARY}",
        "Content-Type: application/pdf",
        "Content-Transfer-Encoding: base64",
        _format_attachment_header(" ".join(report_name.splitlines())),
        "",
        *base64.encodebytes(pdf_bytes).decode().splitlines(),
        "",
        f"--{_BOUNDARY}--",
        "",
    ]
    return "\r\n".join(lines).encode()


def _format_attachment_header(file_name: str) -> str:
    if _PLAIN_TEXT.fullmatch(file_name):
        return f'Content-Disposition: attachment;\r\n filename="{file_name}"'
    return _format_header(
        "Content-Disposition",
        f"attachment; filename*={encode_rfc2231(file_name, 'utf-8')}",
    )


def _format_header(name: str, value: str) -> str:
    return SMTPUTF8.fold(*SMTPUTF8.header_store_parse(name, value)).removesuffix("\r\n")
